"""DataFrame transformations shared by the jobs, all tolerant of key skew."""
