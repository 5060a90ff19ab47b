"""Raw-table schemas, typed scans and table publishing."""
