"""Payload sources: message logs, Kafka topics, file upload notices and watched directories."""
