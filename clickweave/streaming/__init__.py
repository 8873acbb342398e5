"""Streaming tables that update as the export arrives and stay exact despite late or duplicate events."""
