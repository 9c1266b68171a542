"""Reusable DataFrame operators: record parsing, upserts, links, rankings, sketches."""
