"""Generic distributed operators, independent of the order and delivery domain."""
