"""Feed readers, landing of fetched API bodies, and file-system checks."""
