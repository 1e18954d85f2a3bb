"""Warehouse ETL jobs: extracts to staging, staging to star schema, and star schema to reports."""
