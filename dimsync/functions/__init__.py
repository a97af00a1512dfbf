"""Column expressions for lossless JSON parsing, strict casts and UTC calendar arithmetic."""
