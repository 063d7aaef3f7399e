"""Topic modeling plans for plain text, the shared model and library-submitted topic mixtures."""
