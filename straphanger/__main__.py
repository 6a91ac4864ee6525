from straphanger.cli import main

main()
