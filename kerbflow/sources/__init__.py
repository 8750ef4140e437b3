"""Data sources: tables, topics, and change data capture (CDC) from tables to topics."""
