"""Readers and writers: Parquet tables, headed CSV, JSON records, landed CSV text,"""
