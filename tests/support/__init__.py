"""Shared test data builders and assertion helpers. All people, accounts and addresses are fictional."""
