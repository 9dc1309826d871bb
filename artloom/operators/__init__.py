"""Generic DataFrame operators that stay correct and use bounded resources under heavy key skew."""
