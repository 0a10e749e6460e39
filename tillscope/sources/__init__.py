"""Readers: the purchase log, raw CSV uploads, stored report tables and JDBC tables."""
