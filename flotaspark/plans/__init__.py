"""Multi-step jobs: request-log parsing, change sets, reports and publication."""
