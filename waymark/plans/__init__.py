"""End-to-end jobs that read and write tables: individual marts, the daily refresh and incremental updates."""
