"""Click data sources: Kafka topics, file streams and archived tables."""
