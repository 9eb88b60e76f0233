"""Readers for the raw feeds: landed tables, API payloads, document exports,
JDBC tables and the order form's CSV lists."""
