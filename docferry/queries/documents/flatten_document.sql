SELECT version, esDocument.* FROM accounts
