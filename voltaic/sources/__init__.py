"""Readers and writers of raw exports, property logs, notifications and registries."""
