"""Writing stored tables, the deal file and CRM create requests."""
