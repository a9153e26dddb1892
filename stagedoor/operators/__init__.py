"""Distributed building blocks: ids, integrity checks, booking, sessions, components."""
