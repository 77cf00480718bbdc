"""Load steps implemented as DataFrame transformations."""
