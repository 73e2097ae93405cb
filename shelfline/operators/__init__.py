"""Parameterised DataFrame operators.  They take column names and constants as arguments,
use the caller's session, never print, and stay lazy unless their purpose is to write,
materialise or inspect data."""
