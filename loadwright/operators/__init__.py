"""Operators: manifest resolution, file checks, profiles, outcomes and audit analytics."""
