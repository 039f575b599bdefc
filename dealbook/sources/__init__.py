"""Declared schemas, readers, workspace, versioned tables and CSV I/O."""
