"""Read-only reports over the warehouse: the terminal network, data-quality audits and traffic estimates."""
