"""Readers and writers: event exports, stored model parameters and segment profiles."""
