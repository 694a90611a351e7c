"""Tests of the library against independent SQL, plain-Python versions and hand-built rows."""
