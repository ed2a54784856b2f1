"""DataFrame operators shared by the jobs. Each stays parallel under heavy key skew."""
