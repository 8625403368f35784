"""DataFrame-to-DataFrame operators: rules and fused checks, validation
products, silver standardisation, gold tables, read queries, profiles,
exploration, repairs, monitoring and schedule expansion."""
