"""Commercial analytics for pharmaceutical sales, prescriptions, field force and campaigns."""

__version__ = "0.1.0"
