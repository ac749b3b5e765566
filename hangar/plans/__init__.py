"""End-to-end batch plans composed from the operators."""
