"""Reading inputs and writing outputs: scans, lookups, schema conforming and
partition-replacing writers."""
