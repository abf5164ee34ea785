"""Examples of the DataFrame operators."""
