"""DataFrame transformations for the company, review and policy warehouse."""
