"""Column expressions for transaction ids, event time, money arithmetic, validation rules and risk features."""
