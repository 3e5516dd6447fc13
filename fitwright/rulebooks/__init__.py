"""Business rules by line of business. Each rule is named after the clause it implements."""
