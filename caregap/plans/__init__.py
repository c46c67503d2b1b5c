"""Core analysis logic, written as DataFrame transformations that publish no output."""
