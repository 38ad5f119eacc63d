"""Incremental maintenance of each parcel's latest transactions: batch upserts and a
Structured Streaming job that applies one upsert per micro-batch."""
