"""Declarative data tests for any table: ``rules`` defines them, ``suite`` runs them, ``report`` summarizes results."""
