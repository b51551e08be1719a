"""The data work: reports, integrity checks, rule checks and ordered change operators."""
