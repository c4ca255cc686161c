"""Business queries, parameterised reports, BI measures and exploratory statistics."""
