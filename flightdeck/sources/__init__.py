"""Readers: raw on-time lines, ZIP archives, topic records, saved text results."""
