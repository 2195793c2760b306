"""Read-only audits and analyses of the store, the deliveries and the test cases."""
