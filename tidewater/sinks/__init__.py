"""Writers: warehouse files, catalog tables, serving tables and the run ledger."""
