"""Generic DataFrame operators with no weather-specific logic.

All operators are exact and skew-resistant: a hot key never determines the size of a task.
"""
