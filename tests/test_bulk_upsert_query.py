from docferry.layout import VISIBLE_STATES
from docferry.queries.common import table
from docferry.queries.indexing.upserts import bulk_upsert_with_retries


def test_outcomes_contain_last_sent_summary_per_account(spark, datasets):
    accounts_df = table(spark, datasets["awkward"], "accounts")
    visible_df = accounts_df.filter(accounts_df.state.isin(*VISIBLE_STATES)).orderBy(
        "record_id"
    )
    sent_rows = visible_df.select("accountId", "esDocument.summary").dropna().collect()
    outcomes_df = bulk_upsert_with_retries(spark, datasets["awkward"])
    summaries = dict(
        outcomes_df.select("account_id", "summary").dropna(subset="summary").collect()
    )
    assert summaries == dict(sent_rows) and len(summaries) < len(sent_rows)
