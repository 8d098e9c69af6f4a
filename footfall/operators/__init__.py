"""Generic DataFrame operators that have no clickstream-specific logic and stay parallel under key skew."""
