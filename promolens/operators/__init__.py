"""Report operators. Each takes ``Tables`` and parameters and returns a lazy DataFrame."""
