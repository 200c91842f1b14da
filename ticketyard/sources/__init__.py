"""Readers and writers at the edges of the warehouse: Parquet tables, the raw CSV feed and the fine lookup."""

from ticketyard.sources.tables import read_fines, read_payments, read_tickets, table_path

__all__ = ["read_fines", "read_payments", "read_tickets", "table_path"]
