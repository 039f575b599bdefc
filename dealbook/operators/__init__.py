"""Generic DataFrame operators used by the CRM jobs."""
