"""Field names and constants for the resume collection."""

# Columns of a source record.
ACCOUNT = "accountId"
DOCUMENT = "esDocument"

# The column in which a reader reports a record's type mismatch, if any.
TYPE_MISMATCH = "_misfit"

# Document fields used only as model input and excluded from the index.
HELPER_LISTS = ("allJobDescs", "allNormalizedJobTitles")

# Document fields that track activity: the last edit and the last job application.
ACTIVITY_DATES = ("lastModified", "jsLastAppliedDate")

# Document fields excluded from both payload layouts, so changing them needs no re-embedding.
MODEL_EXCLUDED_FIELDS = (
    "state",
    "country",
    "lastModified",
    "jsLastAppliedDate",
    "extra",
)

# The embedding field of an indexed document, and its expected number of dimensions.
VECTOR = "resumeVector"
DIMENSIONS = 16

# The column of a versioned index that marks an entry as a tombstone and stores the purge reason.
PURGED = "purged"

# The visibility states in which a resume is searchable.
VISIBLE_STATES = ("PUBLIC", "LIMITED")

# The home market, and the two special values of a `countries` argument.
HOME_COUNTRY = "US"
ALL_COUNTRIES = "all"
REST_OF_WORLD = "ROW"
