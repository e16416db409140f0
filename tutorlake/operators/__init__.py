"""General relational operators the learning plans are composed from."""
