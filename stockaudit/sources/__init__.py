"""Readers and writers: raw extracts, clean ledgers and report outputs."""
