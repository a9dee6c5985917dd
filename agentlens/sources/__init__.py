"""Readers and decoders for raw and stored inputs."""
