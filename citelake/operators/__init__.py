"""Reusable, skew-resistant DataFrame transformations: no hot key can overload a single task."""
