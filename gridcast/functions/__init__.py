"""Column expressions shared by the operators (see ``gridcast.functions.expr``)."""
