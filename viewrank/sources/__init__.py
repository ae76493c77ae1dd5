"""Readers, decoders and writers for the job's inputs and outputs."""
