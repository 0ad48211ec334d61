"""Declared schemas, feed readers, versioned table storage and the customer extract parser."""
