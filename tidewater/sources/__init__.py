"""Readers: warehouse tables and files, sharded tables, documents, JDBC."""
