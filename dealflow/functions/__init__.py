"""Column expressions: deal rules, JSON payloads, CSV record parsing and UTC calendar arithmetic."""
