"""DataFrame transformations that parse, validate, repair and merge incoming data."""
