"""Deadline monitoring: a live board of unmatched events, and append-only alerts that are emitted once."""
