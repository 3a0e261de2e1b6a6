"""Batch jobs for the topic: publishing, draining, decoding and inspecting messages."""
