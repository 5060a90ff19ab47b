"""DataFrame operators: cleaning, conforming, reconciliation, reports and checks."""
