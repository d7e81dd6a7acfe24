"""Readers for landed inputs (batch and streaming, declared schemas) and live sources."""
