"""DataFrame-to-DataFrame operators: messages, scope, model, reports."""
