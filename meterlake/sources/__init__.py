"""Readers for the raw inputs and the stored, versioned trip tables."""
