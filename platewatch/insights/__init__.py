"""Analytics on the raw feeds beyond rules and key joins: entity resolution, classification, topics, record linkage."""
